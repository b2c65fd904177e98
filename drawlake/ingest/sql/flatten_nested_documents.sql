SELECT
    document_id,
    launchid,
    hop AS forwardedfor,
    checkoutid,
    make_timestamp(epoch_us(received_at)) AS received_at,
    shipping.method AS shipping_method,
    invoice.type AS invoiceinfo_type,
    invoice.detail AS invoiceinfo_detail,
    invoice.taxid AS invoiceinfo_taxid,
    shipping.recipient.firstname AS shipping_recipient_firstname,
    shipping.recipient.lastname AS shipping_recipient_lastname,
    shipping.recipient.phonenumber AS shipping_recipient_phonenumber,
    shipping.address.address1 AS shipping_address_address1,
    shipping.address.city AS shipping_address_city,
    shipping.address.postalcode AS shipping_address_postalcode,
    totals.items.total AS totals_items_total,
    tax.type AS totals_taxes_type,
    amount AS totals_taxes_amounts,
    totals.items.details.price AS totals_items_details_price,
    totals.items.details.discount AS totals_items_details_discount
FROM request_documents
LEFT JOIN unnest(forwardedfor) AS hops (hop) ON true
LEFT JOIN unnest(invoiceinfo) AS invoices (invoice) ON true
LEFT JOIN unnest(totals.taxes) AS taxes (tax) ON true
LEFT JOIN unnest(tax.amounts) AS amounts (amount) ON true
