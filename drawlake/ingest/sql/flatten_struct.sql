SELECT
    document_id,
    shipping.method AS shipping_method,
    shipping.recipient.firstname AS shipping_recipient_firstname,
    shipping.recipient.lastname AS shipping_recipient_lastname,
    shipping.recipient.phonenumber AS shipping_recipient_phonenumber,
    shipping.address.address1 AS shipping_address_address1,
    shipping.address.city AS shipping_address_city,
    shipping.address.postalcode AS shipping_address_postalcode
FROM request_documents
