-- Listed lake objects whose name is not in the manifest.
SELECT path FROM lake_files WHERE path NOT IN (SELECT name FROM load_manifest WHERE name IS NOT NULL)
