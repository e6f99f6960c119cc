"""Model stages, training, selection, evaluation and scoring on Spark MLlib."""
