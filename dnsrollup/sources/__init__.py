"""Readers for DNS logs, the address plan and supporting tables. All use explicit schemas."""
