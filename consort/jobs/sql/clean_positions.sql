SELECT * FROM ${clean_fixes}
