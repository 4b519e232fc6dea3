"""Pure transformations that normalize the nested, denormalized feeds into flat tables."""
