"""DuckDB reference SQL for the ``deliveries`` queries that depend only on file names."""

_WITH_FILES = r"""
WITH names AS (
    SELECT file_path, split_part(file_path, '/', 1) AS base_folder, octet_length(file_bytes) AS size_bytes,
           state_abbr AS folder_state,
           regexp_extract(file_path, '^[^/]+/USA_FCC-bdc/[^/]+/bdc_\d\d_(\w+)_fixed_broadband\.(csv|zip)$', 1)
               AS token,
           regexp_extract(file_path,
               '^[^/]+/USA_FCC-bdc/resources/bdc_us_provider_list_[A-Z]\d\d_([^/]*)\.(csv|zip)$',
               ['suffix', 'extension']) AS list
    FROM lake_files
    LEFT JOIN state_codes ON split_part(file_path, '/', 3) = concat_ws('_', state_fips, state_abbr, state_name)),
files AS (
    SELECT file_path, base_folder,
           CASE WHEN list.extension <> '' THEN 'provider_list'
                WHEN folder_state IS NULL THEN 'other'
                WHEN token IN (SELECT file_token FROM technology_codes) THEN 'availability'
                WHEN regexp_full_match(file_path, '[^/]+/USA_Census/[^/]+/tl_\d\d_tabblock20\.(shp|zip)')
                THEN 'blocks' ELSE 'other' END AS kind,
           folder_state, token, list.suffix, size_bytes
    FROM names),
kinds AS (
    SELECT file_path, base_folder, kind, if(kind IN ('availability', 'blocks'), folder_state, NULL) AS state_abbr,
           if(kind = 'availability', token, NULL) AS file_token,
           if(kind = 'provider_list', suffix, NULL) AS list_suffix, size_bytes
    FROM files)
"""

INPUT_MANIFEST = f"""{_WITH_FILES}
SELECT *, kind = 'availability' OR (kind <> 'other' AND 1 = row_number() OVER (
              PARTITION BY base_folder, kind, state_abbr
              ORDER BY list_suffix DESC, file_path NOT LIKE '%.shp', file_path)) AS selected
FROM kinds
"""

MISSING_INPUTS = f"""{_WITH_FILES},
needs AS (SELECT state_abbr, unnest(['availability', 'blocks']) AS missing_kind
          FROM state_codes WHERE state_abbr <> 'ZZ'
          UNION ALL SELECT 'ALL', 'provider_list')
SELECT base_folder, unnest((SELECT list(needs) FROM needs), recursive := true)
FROM (SELECT DISTINCT base_folder FROM kinds)
EXCEPT SELECT base_folder, coalesce(state_abbr, 'ALL'), kind FROM kinds
"""
