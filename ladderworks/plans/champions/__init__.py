"""Reports on champions, the characters that players pick."""
