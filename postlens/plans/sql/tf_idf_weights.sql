SELECT row_id, term_id, tf, weight FROM ${term_weights}
