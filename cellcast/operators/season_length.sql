-- needs: infer_frequency
SELECT site_id, modal_gap_us,
    CAST(CASE
        WHEN 86400000000 > modal_gap_us THEN round_even(86400000000 / modal_gap_us, 0)
        WHEN 604800000000 > modal_gap_us THEN round_even(604800000000 / modal_gap_us, 0)
        WHEN 31536000000000 > modal_gap_us THEN round_even(31536000000000 / modal_gap_us, 0)
        ELSE 1 END AS INTEGER) AS season_length
FROM infer_frequency
