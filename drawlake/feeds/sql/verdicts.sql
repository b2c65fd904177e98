-- Each account's last decided review.
SELECT account_id, review_id, make_timestamp(epoch_us(reviewed_at)) AS reviewed_at, is_bot
FROM account_reviews
WHERE is_bot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY account_reviews.reviewed_at DESC, review_id DESC) = 1
