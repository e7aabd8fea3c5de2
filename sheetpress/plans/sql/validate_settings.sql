WITH checked AS (
    SELECT *, CASE WHEN coalesce(catalog_name, '') = '' THEN 'catalog_name'
                   WHEN coalesce(source_schema, '') = '' THEN 'source_schema'
                   WHEN coalesce(source_volume, '') = '' THEN 'source_volume'
                   WHEN coalesce(dest_schema, '') = '' THEN 'dest_schema'
                   WHEN coalesce(dest_volume, '') = '' THEN 'dest_volume'
                   WHEN coalesce(dest_metadata_table, '') = '' THEN 'dest_metadata_table'
                   WHEN coalesce(worksheet_name, '') = '' THEN 'worksheet_name'
              END AS missing_setting
    FROM job_settings
), resolved AS (
    SELECT job_id,
           format('/Volumes/{}/{}/{}', catalog_name, source_schema, source_volume) AS source_folder,
           format('/Volumes/{}/{}/{}', catalog_name, dest_schema, dest_volume)
               || if(dest_subfolder <> '', '/' || dest_subfolder, '') AS output_folder,
           format('{}.{}.{}', catalog_name, dest_schema, dest_metadata_table) AS ledger_table
    FROM checked
    WHERE missing_setting IS NULL
), counts AS (
    SELECT job_id, count(DISTINCT path) AS n_workbooks
    FROM resolved
    LEFT JOIN workbook_arrivals ON starts_with(path, 'file:' || source_folder || '/')
    GROUP BY ALL
)
SELECT job_id, missing_setting, source_folder, output_folder,
       output_folder || '/checkpoints' AS checkpoint_folder, ledger_table, n_workbooks
FROM checked
LEFT JOIN resolved USING (job_id)
LEFT JOIN counts USING (job_id)
