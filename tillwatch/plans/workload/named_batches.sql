SELECT t.*, coalesce(object_name, 'Ad-Hoc') AS object_name
FROM statement_text t LEFT JOIN catalog_objects USING (object_id)
