"""DataFrame transformations that never require a whole table or group to fit in a single task."""
