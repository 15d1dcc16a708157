WITH tagged AS ${tag_positions}
SELECT * FROM ${distinct_pairs_of_tagged}
