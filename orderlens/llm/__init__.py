"""Operations on text corpora for training language models, run as Spark jobs."""
