"""Data mining: market basket analysis and duplicate customer detection."""
