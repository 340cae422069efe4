WITH trimmed AS (
    SELECT txn_id, customer_id,
           nfc_normalize(trim(COLUMNS('^(customer_name|email|phone|address|city|zipcode|country)$'), ' ')), age,
           nfc_normalize(trim(COLUMNS('^(gender|segment|txn_date|txn_time)$'), ' ')),
           quantity, price, total_amount,
           nfc_normalize(trim(COLUMNS('^(category|brand|feedback|.*_method|order_status)$'), ' ')), rating,
           nfc_normalize(trim(COLUMNS('^product_'), ' ')), batch_id
    FROM sales
), spellings AS (
    SELECT label, spelling, first(spelling) OVER (
               PARTITION BY label, lower(spelling) ORDER BY count(*) DESC, spelling) AS standard
    FROM (UNPIVOT trimmed ON city, country, category, brand, payment_method, product_id
          INTO NAME label VALUE spelling)
    GROUP BY label, spelling
), dated AS (
    SELECT * REPLACE (
               (SELECT standard FROM spellings WHERE label = 'city' AND spelling = city) AS city,
               (SELECT standard FROM spellings WHERE label = 'country' AND spelling = country) AS country,
               (SELECT standard FROM spellings WHERE label = 'category' AND spelling = category) AS category,
               (SELECT standard FROM spellings WHERE label = 'brand' AND spelling = brand) AS brand,
               (SELECT standard FROM spellings
                WHERE label = 'payment_method' AND spelling = payment_method) AS payment_method,
               (SELECT standard FROM spellings
                WHERE label = 'product_id' AND spelling = product_id) AS product_id),
           try_cast(CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d-\d\d( 00:00:00)?') THEN txn_date[:10]
                         WHEN regexp_full_match(txn_date, '\d\d/\d\d/\d{4}')
                         THEN concat_ws('-', txn_date[7:], txn_date[:2], txn_date[4:5]) END AS DATE) AS sale_date
    FROM trimmed
)
SELECT *, CASE WHEN regexp_full_match(txn_time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
               THEN (sale_date + try_cast(txn_time AS TIME)) AT TIME ZONE 'UTC' END AS sold_at
FROM dated
