WITH fixes AS ${clean_fixes}
FROM (WITH positions AS (FROM fixes) FROM ${tag_positions})
