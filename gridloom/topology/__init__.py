"""Graph analysis of the technology and commodity network and of the transmission grid."""
