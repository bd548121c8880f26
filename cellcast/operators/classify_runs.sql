WITH known AS (
    SELECT * FROM (VALUES
        (1, 'PROPHET'), (2, 'AUTOARIMA'), (3, 'AUTOETS'), (4, 'AUTOTHETA'), (5, 'AUTOMFLES'),
        (6, 'AUTOTBATS'), (7, 'GRU'), (8, 'LSTM'), (9, 'TCN'), (10, 'TETS')
    ) k(i, t)
),
typed AS (
    SELECT
        r.run_id,
        CASE WHEN upper(trim(r.params['model_type'])) <> '' THEN upper(trim(r.params['model_type'])) END AS from_param,
        (SELECT t FROM known WHERE contains(upper(r.experiment), t) ORDER BY i LIMIT 1) AS from_exp,
        (SELECT t FROM known WHERE len(list_filter(map_keys(r.params), lambda x: starts_with(x, lower(t) || '_'))) > 0 ORDER BY i LIMIT 1) AS from_prefix
    FROM model_runs r
)
SELECT run_id,
    coalesce(from_param, from_exp, from_prefix) AS model_type,
    CASE WHEN coalesce(from_param, from_exp, from_prefix) IN ('PROPHET', 'AUTOARIMA', 'AUTOETS', 'AUTOTHETA', 'AUTOMFLES', 'AUTOTBATS')
         THEN 'statistical' ELSE 'neural' END AS family,
    CASE WHEN from_param IS NOT NULL THEN 'param' WHEN from_exp IS NOT NULL THEN 'experiment'
         WHEN from_prefix IS NOT NULL THEN 'prefix' ELSE 'default' END AS source
FROM typed
