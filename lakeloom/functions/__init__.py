"""Column expressions shared by the jobs: UTC time parts and text helpers."""
