"""Generic table operators: cleaning and declarative data checks."""
