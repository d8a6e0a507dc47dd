"""Sales business logic as DataFrame transformations. None of them writes to the warehouse."""
