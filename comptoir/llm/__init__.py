"""Operations on text, page and vector corpora that prepare training data for language models."""
