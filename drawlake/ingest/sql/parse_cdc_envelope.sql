-- uses: change_records
SELECT
    sequence_number,
    doc ->> '$.awsRegion' AS awsRegion,
    doc ->> '$.eventSource' AS eventSource,
    doc ->> '$.recordFormat' AS recordFormat,
    doc ->> '$.userIdentity' AS userIdentity,
    try_cast((doc -> '$.dynamodb.SizeBytes')::TEXT AS INTEGER) AS SizeBytes,
    new_image IS NOT NULL AS has_new_image,
    old_image IS NOT NULL AS has_old_image
FROM change_records
