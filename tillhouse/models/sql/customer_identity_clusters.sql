WITH RECURSIVE accounts AS (
    SELECT customer_id, email, phone FROM bronze_txn WHERE customer_id IS NOT NULL
    UNION SELECT customer_id, email, phone FROM prior_customers
), contacts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM accounts WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM accounts WHERE length(contact) >= 7
), reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN contacts a ON a.customer_id = other_id JOIN contacts b USING (contact)
)
SELECT customer_id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_size
FROM reached GROUP BY customer_id
