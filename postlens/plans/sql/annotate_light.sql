SELECT row_id, IF(len(kept) = 0, '', array_to_string(kept, ' ')) AS unigrams, len(kept)::INTEGER AS text_length
FROM ${light_unigrams}
