"""Pure transformations that build dashboard reports from normalized tables."""
