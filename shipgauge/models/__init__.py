"""The model layer: typed staging views and the two marts."""
