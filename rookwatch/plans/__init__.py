"""Query plan patterns that keep jobs balanced and fault tolerant under data skew."""
