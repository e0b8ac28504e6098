"""Training and scoring for the game and player models."""
