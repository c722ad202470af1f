"""Operations on text corpora: filtering, deduplication, mixing and tokenising at scale."""
