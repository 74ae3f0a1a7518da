"""Link analysis over shared identities and card-terminal traffic."""
