"""Deployable jobs: split, train, publish and score, plus supporting table loads."""
