-- The serving index without ids 0 to 99.
SELECT _id, "Company", "Sentiment" FROM serving_index WHERE NOT (_id >= 0 AND _id < 100)
