"""Models and ratings fitted on historical starts."""
