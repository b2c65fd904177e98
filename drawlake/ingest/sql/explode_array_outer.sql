SELECT document_id, hop AS forwardedfor
FROM request_documents
LEFT JOIN unnest(forwardedfor) AS hops (hop) ON true
