"""Operations on text corpora for language-model training: cleaning, deduplication,
classification, mixing, tokenisation, scoring and packing."""
