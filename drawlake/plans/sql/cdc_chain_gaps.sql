-- uses: changes, images
SELECT
    this.event_id,
    this.entry_id,
    this.event_name,
    this.changed_at,
    earlier.event_id AS previous_event_id,
    CASE
        WHEN this.step = 1 AND this.event_name <> 'INSERT' THEN 'no_history'
        WHEN earlier.event_name = 'REMOVE' AND this.event_name <> 'INSERT' THEN 'missing_insert'
        WHEN earlier.event_name <> 'REMOVE' AND this.event_name = 'INSERT' THEN 'missing_remove'
        WHEN this.event_name <> 'INSERT' AND was.side IS NOT NULL
            AND (was.plain, was.shipping, was.totals, was.validationSummary)
                IS DISTINCT FROM (earlier.plain, earlier.shipping, earlier.totals, earlier.validationSummary)
            THEN 'image_mismatch'
    END AS problem
FROM changes AS this
LEFT JOIN changes AS earlier ON earlier.entry_id = this.entry_id AND earlier.step = this.step - 1
LEFT JOIN images AS was ON was.sequence_number = this.sequence_number AND was.side = 'old'
WHERE problem IS NOT NULL
