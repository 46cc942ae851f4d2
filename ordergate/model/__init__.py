"""The reorder model: labelled data, training, scoring and evaluation metrics."""
