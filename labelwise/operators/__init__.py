"""DataFrame operators: splits, classifiers, neighbour search, metrics, validation and merges."""
