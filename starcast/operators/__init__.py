"""Generic DataFrame operators, independent of the user, business and rating schemas."""
