"""Read-only reports on the chat history, implemented as DataFrame transformations."""
