"""Reports on the corrected daily counts: trends, reporting patterns, per capita rates and area totals."""
