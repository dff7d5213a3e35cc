SELECT row_id, word_index::INTEGER AS word_index, word, lemma, tag FROM ${tagged_words}
