SELECT *, ${pair_rank} AS group_id_rank FROM ${distinct_pairs}
