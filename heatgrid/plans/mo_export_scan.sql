-- Every export row as a list of its pipe-separated fields.
SELECT enm, query, line, string_split(line, '|') AS fields FROM mo_exports
