-- Every mention as company and sentiment rounded half-even on its exact binary value.
SELECT company AS "Company", CAST(printf('%.2f', sentiment) AS DOUBLE) AS "Sentiment" FROM mention_log
