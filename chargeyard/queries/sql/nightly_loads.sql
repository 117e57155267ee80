SELECT * FROM (VALUES
    (1, TIMESTAMP '2026-07-29 02:00:00'), (2, TIMESTAMP '2026-07-30 02:00:00'), (3, NULL)
) loads(load_no, cutoff)
