"""Generic verbs over movie DataFrames. Each takes and returns a lazy DataFrame."""
