"""The conversion model: splitting, training, evaluating, saving and scoring."""
