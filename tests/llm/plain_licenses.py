"""Pure-Python reference licence scan: compares every passage to every template, without pruning."""

from __future__ import annotations

import math
import re
from collections import Counter

from consort.llm.license_templates import ALL_RIGHTS_RESERVED, UNVERSIONED_PREFIX
from consort.llm.licenses import NOTICE_CHARS, UNRECOGNISED
from consort.llm.tf_idf import STOP_WORDS


def words(text: str) -> list[str]:
    text = text.lower().replace("licenc", "licens").replace("gplv", "gpl ")
    tokens = re.findall(r"([^\W\d_]+|[0-9]+(?:\.[1-9])?)(?:\.0)?", text)
    return [word for word in tokens if word not in STOP_WORDS]


def terms(passage: list[str]) -> list[str]:
    return passage + [" ".join(bigram) for bigram in zip(passage, passage[1:])]


def license_rank(name: str) -> int:
    return {UNRECOGNISED: 3, ALL_RIGHTS_RESERVED: 2}.get(
        name, name.startswith(UNVERSIONED_PREFIX)
    )


class LicenseTemplates:
    def __init__(self, texts: list[tuple[str, str]]) -> None:
        self.size = len(texts)
        self.holding = Counter(
            term for _, text in texts for term in set(terms(words(text)))
        )
        self.vectors = [(name, self.vector(words(text))) for name, text in texts]

    def vector(self, passage: list[str]) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + self.size) / (1 + self.holding[term])))
            for term, count in Counter(terms(passage)).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def matches(self, passage: list[str], threshold: float) -> list[tuple[str, float]]:
        query_vector, results = self.vector(passage), []
        for name, vector in self.vectors:
            shared_terms = query_vector.keys() & vector.keys()
            cosine = round(
                sum(query_vector[term] * vector[term] for term in shared_terms), 9
            )
            if cosine >= threshold and len(shared_terms) >= min(len(vector), 2):
                versions = vector.keys() & words(
                    " ".join(re.findall(r"-(\d+\.\d+)", name))
                )
                results += [(name, cosine)] * (versions <= shared_terms)
        return results


def passages(text: str, notices: LicenseTemplates) -> list[list[str]]:
    segments = [
        tokens
        for s in re.split(r"\n|[.!?][ \t]++(?![0-9])", text)
        if (tokens := words(s))
    ]
    runs: list[list[int]] = []
    for i, segment in enumerate(segments):
        if sum(term in notices.holding for term in terms(segment)) >= len(segment):
            runs += [[i, i]] * (not runs or i - runs[-1][1] > 3)
            runs[-1][1] = i
    spans = [(first, last) for first, last in runs if last - first > 1]
    spans += [(i, i + offset) for offset in (0, 1) for i in range(len(segments))]
    return [sum(segments[first : last + 1], []) for first, last in spans]


def scan(
    files: dict[str, str | None], templates: dict, threshold: float = 0.5
) -> dict[str, tuple]:
    """Map each path to its licence, the similarity score and the path of the declaring file."""
    texts = [(name, text) for name, variants in templates.items() for text in variants]
    all_templates = LicenseTemplates(texts)
    notices = LicenseTemplates(
        [entry for entry in texts if len(entry[1]) <= NOTICE_CHARS]
    )
    declared, licenses_by_dir = {}, {}
    for path, text in files.items():
        directory, _, name = path.rpartition("/")
        indexed_passages = enumerate(passages(text or "", notices))
        matches = [
            (*m, i) for i, p in indexed_passages for m in notices.matches(p, threshold)
        ]
        is_license_file = name.startswith(("LICENSE", "COPYING"))
        if matches or is_license_file:
            file_matches = all_templates.matches(words(text or ""), threshold) or [
                (UNRECOGNISED, 0)
            ]
            matches += [(*m, -1) for m in file_matches]
            matches.sort(
                key=lambda m: (license_rank(m[0]), m[2] >= 0, -m[1], m[2], m[0])
            )
            best, cosine, _ = matches[0]
            declared[path] = best, cosine or None, path
            if is_license_file:
                licenses_by_dir.setdefault(directory, []).append(
                    (license_rank(best), -cosine, path)
                )

    def find_inherited_license(path: str) -> tuple:
        while path := path.rpartition("/")[0]:
            if path in licenses_by_dir:
                return declared[min(licenses_by_dir[path])[2]]
        return None, None, None

    return {path: declared.get(path) or find_inherited_license(path) for path in files}
