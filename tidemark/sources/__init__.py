"""Readers for raw inputs."""
