SELECT row_id, clean_text FROM ${stored_texts}
