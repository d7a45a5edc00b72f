"""Column-level helpers: literals, text cleaning, JSON menus and geodesy."""
