from shoreledger.cli import main

main()
