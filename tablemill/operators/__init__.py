"""Generic, skew-safe ``DataFrame -> DataFrame`` transformations. None sends a whole group to a single task."""
