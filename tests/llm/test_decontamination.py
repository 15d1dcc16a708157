"""Test detection of benchmark contamination in documents. All benchmark items are synthetic."""

from __future__ import annotations

import random

from consort.llm.decontamination import ContaminationRule, flag_contamination
from consort.llm.queries import benchmark_leaks, read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_matches_agree_with_brute_force_tiling_across_blocks(stressed):
    rng = random.Random(3)
    items = [
        ["q", "r", "s", "t"] + rng.choices("abcd", k=rng.randrange(14))
        for _ in range(24)
    ]
    items += [["q"], ["d", "q"], ["a", "a", "a"]]
    texts = [
        rng.choices("abcd", k=rng.randrange(30)) + items[0][: n % 5] for n in range(40)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force.greedy_tiles(item, text, min(len(item), 3))
            covered = sum(length for *_, length in tiles)
            if (
                covered >= max(0.6 * len(item), min(len(item), 5))
                and items.index(item) == item_id
            ):
                expected[doc_id, item_id] = covered / len(item), sorted(tiles)

    benchmark = table(
        stressed, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    docs = documents(stressed, [" ".join(text) for text in texts])
    rows = flag_contamination(
        docs, benchmark, ContaminationRule(3, 0.6, 5), block_bytes=500
    ).collect()
    actual = {
        (row.doc_id, m.item_id): (m.coverage, m.tiles)
        for row in rows
        for m in row.matches
    }
    assert actual == expected and len(actual) > 20


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    item = prose(1, 4, 10) + " Straße"
    sentences = item.split("\n")
    leaks = [
        f"{prose(2, 12_000)} {item}",
        f" {prose(3, 1)} ".join(reversed(sentences)),
        item.upper().replace(" ", " — “"),
        item,
        item,
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        prose(4),
        " ".join([sentences[0]] * 9),
        "too long, not short",
    ]
    benchmark = table(
        spark,
        [(8, item), (7, item), (1, None), (2, ""), (None, "too short")],
        ITEMS_SCHEMA,
    )
    docs = with_conflicting_columns(
        documents(spark, leaks + clean, [None] * 15), "matches"
    )
    rows = flag_contamination(docs, benchmark).collect()
    assert_conflicting_columns_preserved(rows)
    actual = [
        (row.contaminated, row.coverage, [m.item_id for m in row.matches])
        for row in rows
    ]
    assert actual == [(True, 1.0, [7])] * len(leaks) + [(False, 0.0, [])] * len(clean)
    assert len(rows[1].matches[0].tiles) == 4

    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        not flag_contamination(documents(spark, [item]), benchmark.limit(0))
        .first()
        .contaminated
    )


def test_sample_documents_are_flagged_iff_they_contain_an_item(spark, tables):
    items = [
        row.text.casefold() for row in read_table(spark, tables, "benchmark").collect()
    ]
    docs = read_table(spark, tables, "documents").collect()
    texts = {row.doc_id: row.text.casefold() for row in docs}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flags = benchmark_leaks(spark, tables).select("doc_id", "contaminated")
    assert dict(flags.collect()) == expected


def test_short_items_require_full_match(spark):
    items = ["Who wrote Hamlet?", "Zugzwang", "?!", "猫"]
    benchmark = table(spark, list(enumerate(items, start=1)), ITEMS_SCHEMA)
    texts = [
        "So WHO wrote “Hamlet”…",
        "Who wrote it? Hamlet",
        "a zugzwang",
        "zugzwangs ?!",
        "黑猫",
    ]
    rows = flag_contamination(documents(spark, texts), benchmark).collect()
    assert [[match.item_id for match in row.matches] for row in rows] == [
        [1],
        [],
        [2],
        [],
        [4],
    ]


def test_unspaced_scripts_use_character_level_tiling(spark):
    # Each entry is (item clauses, minimum tile length in characters).
    items = [
        (
            [
                "如果一辆火车每小时行驶六十公里",
                "而另一辆从相反方向开来",
                "它们何时相遇",
            ],
            4,
        ),
        (
            [
                "電車が毎時六十キロで走り",
                "もう一台が反対から来るとき",
                "二台はいつ出会いますか",
            ],
            6,
        ),
        (
            [
                "ถ้ารถไฟวิ่งหกสิบกิโลเมตรต่อชั่วโมง",
                "และอีกขบวนมาจากทิศตรงข้าม",
                "จะพบกันเมื่อใด",
            ],
            12,
        ),
    ]
    rng, texts = random.Random(8), []
    for clauses, _ in items:
        item_text = "".join(clauses)
        noise = "".join(rng.choices(item_text, k=60))
        fragments = [item_text[i : i + 3] for i in range(0, len(item_text), 3)]
        texts += [
            item_text,
            f"{noise}{item_text}{noise}",
            "？".join(clauses[::-1]),
            "".join(fragments[::-1]),
        ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, (clauses, min_match) in enumerate(items):
            tiles = brute_force.greedy_tiles(
                "".join(clauses), text.replace("？", ""), min_match
            )
            if 2 * sum(length for *_, length in tiles) >= len("".join(clauses)):
                expected[doc_id, item_id] = sorted(tiles)

    benchmark = table(
        spark,
        [(n, "，".join(parts)) for n, (parts, _) in enumerate(items)],
        ITEMS_SCHEMA,
    )
    rows = flag_contamination(documents(spark, texts), benchmark).collect()
    assert {
        (row.doc_id, m.item_id): m.tiles for row in rows for m in row.matches
    } == expected
    assert [row.coverage for row in rows] == [1, 1, 1, 0] * 3
