-- Each exported key's highest well-formed line.
SELECT item ->> '$.id' AS entry_id, item, make_timestamp(epoch_us(exported_at)) AS exported_at
FROM (SELECT *, try_cast(item_json AS JSON) AS item FROM entry_export)
WHERE entry_id <> ''
QUALIFY line_id = max(line_id) OVER (PARTITION BY entry_id)
