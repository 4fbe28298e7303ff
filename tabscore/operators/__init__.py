"""Generic DataFrame operators for splitting, preprocessing, metrics and blending."""
