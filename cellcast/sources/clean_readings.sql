WITH landed AS (
    SELECT
        site_id,
        ts AT TIME ZONE 'UTC' AS ts,
        district,
        source_file,
        ingested_at AT TIME ZONE 'UTC' AS ingested_at,
        CASE WHEN (lower(CAST(down AS VARCHAR)) LIKE '%nan') THEN NULL ELSE down END AS down,
        CASE WHEN (lower(CAST(up AS VARCHAR)) LIKE '%nan') THEN NULL ELSE up END AS up,
        CASE WHEN (lower(CAST(rnti_count AS VARCHAR)) LIKE '%nan') THEN NULL ELSE rnti_count END AS rnti_count,
        CASE WHEN (lower(CAST(mcs_down AS VARCHAR)) LIKE '%nan') THEN NULL ELSE mcs_down END AS mcs_down,
        CASE WHEN (lower(CAST(mcs_down_var AS VARCHAR)) LIKE '%nan') THEN NULL ELSE mcs_down_var END AS mcs_down_var,
        CASE WHEN (lower(CAST(mcs_up AS VARCHAR)) LIKE '%nan') THEN NULL ELSE mcs_up END AS mcs_up,
        CASE WHEN (lower(CAST(mcs_up_var AS VARCHAR)) LIKE '%nan') THEN NULL ELSE mcs_up_var END AS mcs_up_var,
        CASE WHEN (lower(CAST(rb_down AS VARCHAR)) LIKE '%nan') THEN NULL ELSE rb_down END AS rb_down,
        CASE WHEN (lower(CAST(rb_down_var AS VARCHAR)) LIKE '%nan') THEN NULL ELSE rb_down_var END AS rb_down_var,
        CASE WHEN (lower(CAST(rb_up AS VARCHAR)) LIKE '%nan') THEN NULL ELSE rb_up END AS rb_up,
        CASE WHEN (lower(CAST(rb_up_var AS VARCHAR)) LIKE '%nan') THEN NULL ELSE rb_up_var END AS rb_up_var
    FROM cell_readings
),
ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY site_id, ts
            ORDER BY ingested_at DESC, source_file DESC,
                down DESC NULLS LAST, up DESC NULLS LAST, rnti_count DESC NULLS LAST,
                mcs_down DESC NULLS LAST, mcs_down_var DESC NULLS LAST, mcs_up DESC NULLS LAST,
                mcs_up_var DESC NULLS LAST, rb_down DESC NULLS LAST, rb_down_var DESC NULLS LAST,
                rb_up DESC NULLS LAST, rb_up_var DESC NULLS LAST, district DESC NULLS LAST
        ) AS rn
    FROM landed
)
SELECT
    site_id,
    ts,
    CASE
        WHEN regexp_replace(district, '^\s+|\s+$', '', 'g') = '' THEN NULL
        ELSE upper(regexp_replace(district, '^\s+|\s+$', '', 'g'))
    END AS district,
    down, up, rnti_count, mcs_down, mcs_down_var, mcs_up, mcs_up_var,
    rb_down, rb_down_var, rb_up, rb_up_var,
    source_file,
    ingested_at
FROM ranked
WHERE rn = 1
