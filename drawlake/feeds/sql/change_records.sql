-- Every record of the change stream with its envelope; doc is null unless it is a JSON object.
SELECT
    sequence_number,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    data,
    doc,
    doc ->> '$.eventID' AS event_id,
    doc ->> '$.eventName' AS event_name,
    doc ->> '$.dynamodb.Keys.id.S' AS entry_id,
    doc ->> '$.dynamodb.ApproximateCreationDateTime' AS change_time,
    epoch_ms(try_cast(regexp_extract(change_time, '^[0-9]{1,14}$') AS BIGINT)) AS changed_at,
    CASE WHEN json_type(doc, '$.dynamodb.NewImage') = 'OBJECT' THEN doc -> '$.dynamodb.NewImage' END AS new_image,
    CASE WHEN json_type(doc, '$.dynamodb.OldImage') = 'OBJECT' THEN doc -> '$.dynamodb.OldImage' END AS old_image
FROM (
    SELECT *, try_cast(regexp_extract(decode(data, 'replace'), '(?s)^\s*\{.*') AS JSON) AS doc
    FROM entry_changes
)
