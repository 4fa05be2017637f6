SELECT version, json_extract(min(data), '$.model')::DOUBLE[] AS model FROM metadata_docs GROUP BY version
