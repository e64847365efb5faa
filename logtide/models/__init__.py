"""Models trained on traffic data and operator questions."""
