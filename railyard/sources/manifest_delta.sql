-- Names in exactly one of the lake listing ('new') and the manifest ('missing').
SELECT name, 'new' AS side FROM (SELECT DISTINCT path AS name FROM lake_files EXCEPT SELECT name FROM load_manifest)
UNION ALL
SELECT name, 'missing' FROM (SELECT DISTINCT name FROM load_manifest EXCEPT SELECT path FROM lake_files)
