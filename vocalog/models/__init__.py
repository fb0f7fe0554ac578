"""Models for imputing missing corpus values and generating text."""
