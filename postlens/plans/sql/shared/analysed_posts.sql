WITH texts AS ${stored_texts}
SELECT * FROM ${analysed_texts}
