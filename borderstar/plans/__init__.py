"""The jobs: loads, dimension preparation, cleaning, checks and analyses over the arrival records."""
