"""Column-expression builders: channels, geometry, market rules, month labels."""
